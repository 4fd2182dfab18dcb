"""Historical analysis of members, domains and workbooks across all daily snapshots."""
