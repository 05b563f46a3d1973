"""Run as ``python -m specimill``, or pass this file to ``spark-submit``."""

from specimill.cli import main

if __name__ == "__main__":
    main()
