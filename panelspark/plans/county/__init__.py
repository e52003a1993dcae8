"""Jobs for the county feed, which holds cumulative cases and deaths per county and day."""
