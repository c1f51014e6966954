"""Jobs for late-arriving data: trade revisions, new rate downloads and duplicate deliveries."""
