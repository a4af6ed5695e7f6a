"""Table schemas and scans, landed-response handling, request planning, sinks."""
