SELECT unnest(['completion', 'upload', 'export', 'store']) AS metric
