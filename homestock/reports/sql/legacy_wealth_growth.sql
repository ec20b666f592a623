-- The nine ZIP growth rates with single-family wealth in every numerator, to reconcile old reports.
-- uses: zip_totals
SELECT zip_code, date, now.sf AS avm_sf, now.mf AS avm_mf, now.tot AS avm_tot,
    avm_sf / nullif(back_1.sf, 0) - 1 AS mom_sf, avm_sf / nullif(back_3.sf, 0) - 1 AS qoq_sf,
    avm_sf / nullif(back_12.sf, 0) - 1 AS yoy_sf,
    avm_sf / nullif(back_1.mf, 0) - 1 AS mom_mf, avm_sf / nullif(back_3.mf, 0) - 1 AS qoq_mf,
    avm_sf / nullif(back_12.mf, 0) - 1 AS yoy_mf,
    avm_sf / nullif(back_1.tot, 0) - 1 AS mom_tot, avm_sf / nullif(back_3.tot, 0) - 1 AS qoq_tot,
    avm_sf / nullif(back_12.tot, 0) - 1 AS yoy_tot
FROM zip_totals
