"""Jobs for deliveries, invoices, transports and truck loads."""
