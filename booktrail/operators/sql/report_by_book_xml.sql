-- One Sale element per fact row, as held by its book and client.
SELECT book_id, client_name, client_nip, sales_id, '<Sale>' || '<Country>' || replace(replace(replace(replace(replace(country, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</Country>' || '<SaleMonth>' || replace(replace(replace(replace(replace(sale_month, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</SaleMonth>' || '<SaleDate>' || replace(replace(replace(replace(replace(strftime(sale_date, '%Y-%m-%d'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</SaleDate>' || '<SalesId>' || replace(replace(replace(replace(replace(sales_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</SalesId>' || '<QuantitySold>' || replace(replace(replace(replace(replace(quantity_sold, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</QuantitySold>' || '<UnitPrice>' || replace(replace(replace(replace(replace(CAST(unit_price AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</UnitPrice>' || '<NettoValue>' || replace(replace(replace(replace(replace(CAST(netto_value AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</NettoValue>' || '<VAT>' || replace(replace(replace(replace(replace(CAST(vat AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</VAT>' || '<BruttoValue>' || replace(replace(replace(replace(replace(CAST(brutto_value AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') || '</BruttoValue>' || '</Sale>' AS xml FROM sale_facts
