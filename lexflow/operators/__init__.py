"""DataFrame-to-DataFrame operators of the statute service."""
