"""DataFrame-to-DataFrame operators: counts, visitor estimates, panels, autoregressions, networks, paths."""
