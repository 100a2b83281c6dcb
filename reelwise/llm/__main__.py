"""``python -m reelwise.llm JOB DATA_DIR``: the corpus jobs on the command line."""

from reelwise.cli import main
from reelwise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], with_streams=False)
