"""Sources and sinks: stored tables, file-backed or Kafka topics, result stores."""
