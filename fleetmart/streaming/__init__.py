"""GPS message decoding and the live fleet KPI job."""
