"""Brute-force reference implementations of the library's distributed algorithms."""

import re

import numpy as np


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def nearest(text, candidates, max_distance):
    """Return the closest candidate and its edit distance, or ``(None, None)`` if none is in range."""
    normalized = text.lower().strip(" ")
    distance, best = min(
        (edit_distance(normalized, c.lower().strip(" ")), c) for c in candidates
    )
    return (best, distance) if distance <= max_distance else (None, None)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def split_fields(line):
    """Parse a CSV line into fields with a state machine; return ``None`` on malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields.append("")
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def split_record_lines(text):
    return [line for line in re.split(r"\r\n|\n|\r", text)[1:] if line]


def impute_by_chained_regression(deviations, iterations):
    """Impute NaNs in an array of (height, weight) deviations by regressing on the individual rows."""
    observed = ~np.isnan(deviations)
    imputed = np.where(observed, deviations, 0.0)
    for _ in range(iterations):
        for target, predictor in ((0, 1), (1, 0)):
            has_target = observed[:, target]
            if len(set(imputed[has_target, predictor])) > 1:
                coefficients = np.polyfit(
                    imputed[has_target, predictor], imputed[has_target, target], 1
                )
                imputed[~has_target, target] = np.polyval(
                    coefficients, imputed[~has_target, predictor]
                )
    return imputed


def density_curve(values):
    """Return a 200-point grid and the Gaussian kernel density estimate at each point."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return grid, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
