"""Run a corpus report: ``python -m tallyhouse.llm REPORT --data FOLDER``."""

from tallyhouse.cli import main
from tallyhouse.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
