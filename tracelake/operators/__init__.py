"""DataFrame operators over the trace and feature-window layers."""
