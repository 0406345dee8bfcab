"""DataFrame-to-DataFrame operators: staging, facts, reports, anomalies, quality, intents."""
