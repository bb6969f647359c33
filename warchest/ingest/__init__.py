"""Jobs that ingest the publisher's archives, downloads and documentation into typed tables."""
