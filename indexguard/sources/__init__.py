"""Table readers, the corporate-action feed parser and the status and violation sinks."""
