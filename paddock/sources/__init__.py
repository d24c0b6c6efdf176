"""Where rows come from: declared schemas, landing files, feed tables and raw JSON lines."""
