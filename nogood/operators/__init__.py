"""DataFrame operators: rules, frontier steps, screening, feature order,
solution analytics and word count."""
