"""Run a corpus job from the command line: ``python -m closebell.llm JOB --data-dir FOLDER [options]``."""

from closebell.__main__ import main
from closebell.llm import (
    chat,
    decontamination,
    divergence,
    jaccard_join,
    license_scan,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    resampling,
    secret_scan,
    tokens,
)

MODULES = [
    quality,
    near_duplicates,
    jaccard_join,
    decontamination,
    secret_scan,
    license_scan,
    divergence,
    resampling,
    mixing,
    tokens,
    neighbours,
    chat,
]

if __name__ == "__main__":
    main(modules=MODULES)
