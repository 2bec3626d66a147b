"""DataFrame -> DataFrame operators of the signal chain, the model and the metrics."""
