"""Jobs that write data: archive extraction, fact loading, result publishing and table updates."""
