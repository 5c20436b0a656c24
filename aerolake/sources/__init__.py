"""Tables, checkpoints, stream sources and sinks."""
