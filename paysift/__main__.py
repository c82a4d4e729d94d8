"""``python -m paysift <command> ...`` runs the command line."""

from paysift.cli import main

raise SystemExit(main())
