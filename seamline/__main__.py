"""Entry point for ``python -m seamline``; this file can also be passed to ``spark-submit``."""

from seamline.cli import main

if __name__ == "__main__":
    main()
