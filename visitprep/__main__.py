"""Entry point for ``python -m visitprep``."""

from visitprep.cli import main

if __name__ == "__main__":
    main()
