"""Jobs that build map layers from manually edited spreadsheets of plots, shapes and points."""
