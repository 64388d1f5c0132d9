"""Jobs that profile, correct, clean and analyse price series."""
