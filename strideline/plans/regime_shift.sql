-- Signed Regime 1 minus Regime 2 mean of HRV and resting HR per subject.
-- uses: regime_labels
SELECT subject_id,
  avg(regime_hrv_mean) FILTER (WHERE regime_hrv = 'Regime 1') - avg(regime_hrv_mean) FILTER (WHERE regime_hrv = 'Regime 2') AS hrv_regime_shift,
  avg(regime_rhr_mean) FILTER (WHERE regime_resting_hr = 'Regime 1') - avg(regime_rhr_mean) FILTER (WHERE regime_resting_hr = 'Regime 2') AS rhr_regime_shift
FROM regime_labels GROUP BY 1
