"""DataFrame-to-DataFrame operators; none collects data to the driver."""
