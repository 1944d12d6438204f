"""Jobs that take a ``Site``, compose operators, and write tables, files and ledger rows."""
