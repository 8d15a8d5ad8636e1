"""Writers: cleaned trips, partitioned cube, unique appends, bulk CSV export."""
