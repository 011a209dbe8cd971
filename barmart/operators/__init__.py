"""DataFrame-to-DataFrame operators. They persist no data other than checkpoints."""
