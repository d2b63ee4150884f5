"""DataFrame operators of the loader: rule checks, key assignment, member discovery, facts."""
