"""``python -m crashlens --job analytics1 --config_folder /conf`` runs the command line."""

from crashlens.cli import main

main()
