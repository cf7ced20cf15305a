"""Reports over the warehouse tables, implemented as DataFrame transformations."""
