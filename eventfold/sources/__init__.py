"""Sources and sinks: typed log readers and writers, raw topic decoding and encoding."""
