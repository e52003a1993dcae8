"""Jobs for the two state feeds: the tracking feed (tests and hospitalizations) and cumulative state cases."""
