"""DataFrame-in, DataFrame-out operators over typed close and tick rows."""
