"""Output sinks: JSON documents, CSV files, report consumers and the quarantine."""
