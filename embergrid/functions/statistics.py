"""Statistical functions for scalars and short arrays, such as the weekly time series of one grid square."""

MIN_P_VALUE = 1e-300


def two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of a z-score, accurate far into the tail and never zero."""
    erfc = f"java_method('org.apache.commons.math3.special.Erf', 'erfc', abs({z}) / sqrt(2D))"
    return f"if({z} IS NULL, NULL, greatest(double({erfc}), {MIN_P_VALUE}D))"


def mann_kendall(series: str) -> str:
    """Return the Mann-Kendall S statistic (increasing minus decreasing pairs) of an array without NULLs."""
    sign_sum = f"aggregate(slice({series}, 1, i), 0, (acc, earlier) -> acc + int(sign(later - earlier)))"
    return f"aggregate(transform({series}, (later, i) -> {sign_sum}), 0, (acc, part) -> acc + part)"


def mann_kendall_variance(series: str) -> str:
    """Return the tie-corrected variance of `mann_kendall` under the null hypothesis of no trend."""
    tie_sizes = f"transform(array_distinct({series}), v -> size(filter({series}, other -> other = v)))"
    tie_correction = (
        f"aggregate({tie_sizes}, 0D, (acc, t) -> acc + t * (t - 1D) * (2 * t + 5))"
    )
    return f"((size({series}) * (size({series}) - 1D) * (2 * size({series}) + 5) - {tie_correction}) / 18)"


def sorted_pairwise_slopes(series: str) -> str:
    """Return the slopes between all pairs of elements, in ascending order."""
    slopes = (
        f"transform(slice({series}, 1, i), (earlier, j) -> (later - earlier) / (i - j))"
    )
    return f"sort_array(flatten(transform({series}, (later, i) -> {slopes})))"


def middle(values: str) -> str:
    """Return the median of a sorted array, or NULL if it is empty."""
    return f"((get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2))) / 2)"
