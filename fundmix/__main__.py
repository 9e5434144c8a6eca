"""Entry point for ``python -m fundmix`` and ``spark-submit``."""

from fundmix.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
