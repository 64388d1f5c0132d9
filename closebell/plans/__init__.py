"""Multi-stage jobs that build the warehouse, review its screening results and generate reports."""
