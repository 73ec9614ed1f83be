"""End-to-end pipelines composed of sources, operators, streams and sinks."""
