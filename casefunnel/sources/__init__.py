"""Reading tables and CRM exports, typed landing and table snapshots."""
