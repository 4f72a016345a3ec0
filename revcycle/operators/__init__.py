"""DataFrame -> DataFrame operators of the revenue-cycle pipeline."""
