"""Reports and estimates over the warehouse tables, implemented as DataFrame transformations."""
