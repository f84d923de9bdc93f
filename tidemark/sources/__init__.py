"""Table readers and writers: the bar table, vendor downloads, exports and the topic."""
