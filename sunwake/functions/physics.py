"""Physical quantities derived from the measures of a single observation."""

import re

from sunwake.schema import MEASURES

# Energy, field, pressure and coupling formulas, followed by products and ratios of measures.
FORMULAS = {
    "solar_wind_energy": "0.5D * proton_density * (sw_speed * sw_speed) / 1e6",
    "imf_total": "sqrt(bx_gse * bx_gse + by_gse * by_gse + bz_gse * bz_gse)",
    "bz_magnitude": "abs(bz_gse)",
    "bz_negative": "if(bz_gse < 0, 1, 0)",
    "bz_southward_strength": "if(bz_gse < 0, -bz_gse, 0)",
    "temp_proxy": "try_divide(flow_pressure, proton_density + 1e-10)",
    "dynamic_pressure": "1.67e-6 * proton_density * (sw_speed * sw_speed)",
    "electric_field_calc": "sw_speed * abs(bz_gse) * 1e-3",
    "epsilon": "if(bz_gse < 0, sw_speed * sw_speed * abs(bz_gse) / 1e6, 0)",
    "speed_density_product": "sw_speed * proton_density",
    "bz_speed_product": "bz_gse * sw_speed",
    "imf_speed_ratio": "try_divide(imf_b_avg, sw_speed + 1e-10)",
}


def get_required_measures(name: str) -> list[str]:
    """Return the measures required to compute a derived quantity."""
    tokens = re.findall(r"\w+", FORMULAS[name])
    return [measure for measure in MEASURES if measure in tokens]
