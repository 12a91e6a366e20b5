"""Sources and sinks: the feed's tables, quote requests and relational export."""
