"""Ad-hoc queries on any table: filtering, pagination, pivots and saved layouts."""
