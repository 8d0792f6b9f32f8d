"""Entry point for running the corpus operators with ``python -m marketflow.llm`` or ``spark-submit``."""

from marketflow.llm.commands import main

if __name__ == "__main__":
    main()
