"""DataFrame-to-DataFrame operators over typed observations."""
