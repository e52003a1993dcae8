"""Jobs for the federal feeds: cases and deaths, laboratory tests and hospital reports by state and date."""
