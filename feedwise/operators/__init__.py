"""DataFrame-to-DataFrame operators: the building blocks the jobs in ``plans`` compose."""
