"""DataFrame -> DataFrame operators over telemetry tables."""
