"""Sources and sinks: the API page log, the paged HTTP pull and the landed raw layer."""
