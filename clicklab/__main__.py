"""``python -m clicklab <job> --root ...`` runs one job (see :mod:`clicklab.cli`)."""

from clicklab.cli import main

main()
