"""Jobs for export orders and their sea transports."""
