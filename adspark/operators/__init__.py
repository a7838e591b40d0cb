"""DataFrame-to-DataFrame operators of the advertising model."""
