"""Entry point for ``python -m spinlake`` and spark-submit."""

from spinlake.cli import main

raise SystemExit(main())
