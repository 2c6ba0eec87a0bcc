"""DataFrame-to-DataFrame operators of the outbound, inbound and upkeep jobs."""
