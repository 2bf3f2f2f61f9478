"""DataFrame operators of the link-ranking engine."""
