"""Entry point for ``python -m vaultmart`` and for spark-submit."""

from vaultmart.cli import main

if __name__ == "__main__":
    main()
