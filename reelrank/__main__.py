"""``python -m reelrank``: run the catalogue report."""

from reelrank.plans.cli import main

if __name__ == "__main__":
    main()
