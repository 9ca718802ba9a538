"""Models trained on flattened fleet telemetry samples. Training and scoring both run as Spark jobs."""
