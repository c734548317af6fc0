"""Entry point for ``python -m kerbflow.llm``."""

from kerbflow.llm.cli import main
from kerbflow.llm.queries import QUERIES

if __name__ == "__main__":
    main(QUERIES)
