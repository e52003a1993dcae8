"""Jobs for the daily refresh of the dashboard tables and the aggregates behind its views."""
